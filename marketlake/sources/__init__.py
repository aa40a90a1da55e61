"""Reading input tables and raw exports, and writing stage and clean tables."""
