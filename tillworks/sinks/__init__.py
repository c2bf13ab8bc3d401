"""Writers for the lake and the warehouse. Every write is safe to retry after an interruption."""
