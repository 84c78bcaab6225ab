"""Transfer selection, leg generation and NFT netting."""
