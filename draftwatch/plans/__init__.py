"""Reports and analyses. Each is a function that takes a vault and returns a DataFrame."""
