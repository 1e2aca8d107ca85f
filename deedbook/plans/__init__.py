"""Multi-step jobs that load the warehouse and publish tables derived from it."""
