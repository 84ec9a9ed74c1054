"""Listing analytics on Spark: from stored search pages to market figures."""
