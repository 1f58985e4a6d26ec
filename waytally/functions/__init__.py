"""Column expressions for time, geospatial and sensor data. All are evaluated natively in the JVM."""
