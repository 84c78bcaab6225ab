"""Column expressions: exact amounts, NFT id lists, display scaling, UTC dates."""
