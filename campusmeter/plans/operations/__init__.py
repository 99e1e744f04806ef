"""Cross-service jobs: source landing, the nightly harvest, downloads and statements."""
