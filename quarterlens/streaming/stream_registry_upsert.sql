$merged_operators
