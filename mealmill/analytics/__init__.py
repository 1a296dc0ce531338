"""Reports and analyses that transform an orders DataFrame into a DataFrame of metrics."""
