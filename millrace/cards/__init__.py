"""Jobs that clean and summarise a game card catalogue and simulate battles between its cards."""
