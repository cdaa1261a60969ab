"""Flow scenario assignment and branching options for each simulation."""
