"""Export the text input files for the dispatch simulator."""
