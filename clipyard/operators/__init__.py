"""DataFrame → DataFrame operators over manifests, predictions and audio tables."""
