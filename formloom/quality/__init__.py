"""Data quality reports that show data managers the issues that cleaning and export would otherwise handle silently."""
