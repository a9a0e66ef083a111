"""Writers: bronze landing, published tables, audit copies, run log and database export."""
