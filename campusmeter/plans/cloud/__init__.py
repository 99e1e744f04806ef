"""Research cloud reports, built from instance lifetimes, projects and allocation requests."""
