"""Dashboard reports on catalog quality, job runs, cost, compute and ML runs."""
