"""DataFrame -> DataFrame operators. They compose with ``DataFrame.transform`` and never
collect row data to the driver."""
