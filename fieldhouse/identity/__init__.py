"""Cross-provider player identity resolution: cleaning, enrichment, matching and clustering."""
