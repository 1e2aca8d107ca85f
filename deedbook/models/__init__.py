"""Statistical models of sales. All row-level work runs in Spark; only bounded-size parameters reach the driver."""
