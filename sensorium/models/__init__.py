"""Model fitting kernels called inside Spark tasks, one small training group at a time."""
