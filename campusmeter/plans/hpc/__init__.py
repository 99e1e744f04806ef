"""HPC reports built from the older cluster's job table and the newer cluster's text exports."""
