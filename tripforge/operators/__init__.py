"""Generic DataFrame operators: cleaning, merges, history, checks, sketches, graphs."""
