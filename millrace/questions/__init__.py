"""Yes/no question answering over passages: sampling, prompting and scoring model responses."""
