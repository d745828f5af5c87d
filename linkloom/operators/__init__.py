"""Graph operators over edge/vertex DataFrames."""
