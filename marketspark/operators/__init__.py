"""Table operators: indicators, cross-market features, ingest rules and regimes."""
