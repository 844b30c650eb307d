"""DataFrame operators for the staffing and sales forecasting workflow."""
