"""Reports from saved monitoring responses: free capacity, outages and uptime."""
