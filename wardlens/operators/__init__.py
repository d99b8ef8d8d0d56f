"""DataFrame operators: preparation, reports, pricing, features and models."""
