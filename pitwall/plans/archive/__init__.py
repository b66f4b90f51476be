"""Archive inventory and reconciliation queries over result files and race logs."""
