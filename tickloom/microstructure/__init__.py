"""Market microstructure analytics on quotes and trades: best bid and offer, spreads, order flow, execution quality."""
