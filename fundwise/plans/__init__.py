"""Plans: the warehouse's jobs, composed from sources and operators."""
