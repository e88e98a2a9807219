"""Loading deliveries into the warehouse tables and maintaining their integrity."""
