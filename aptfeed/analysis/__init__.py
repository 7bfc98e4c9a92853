"""What the trade table says about prices, regions and apartment complexes."""
