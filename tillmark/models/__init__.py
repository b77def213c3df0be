"""Models fitted to purchase histories, as tested alternatives to the fixed rules."""
