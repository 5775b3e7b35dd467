"""Reports for the dashboard, care teams and finance."""
