"""Cost fill: populate missing costs in repricer exports from the purchase sheet."""
