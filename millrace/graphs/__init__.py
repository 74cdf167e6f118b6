"""Graph algorithms: connected components, shortest paths and travelling salesman tours."""
