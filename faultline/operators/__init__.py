"""DataFrame-to-DataFrame jobs: SCD2 dimension, failure mart, reports and checks."""
