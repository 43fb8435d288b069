"""Reading yearly sources, landing copies, warehouse storage and JDBC export."""
