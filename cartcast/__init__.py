"""Shopping-behaviour analytics and next-day purchase prediction on Apache Spark."""
