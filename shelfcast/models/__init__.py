"""Demand models built on MLlib's gradient-boosted trees: a two-stage hurdle model and a single-stage baseline."""
