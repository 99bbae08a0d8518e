"""The stored datasets behind the dashboards, and the jobs that build and maintain them."""
