"""Water rules: extractions, spills, linear plant curves and irrigation agreements."""
