"""DataFrame-to-DataFrame operators over bar lines, curated bars, marks and models."""
