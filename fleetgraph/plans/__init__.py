"""The fleet's analytic jobs, each a function from the fleet's tables to a DataFrame."""
