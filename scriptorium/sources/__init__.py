"""Sources and sinks: landed JSON files, the landing area, the warehouse and JDBC tables."""
