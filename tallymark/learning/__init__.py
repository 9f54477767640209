"""Models trained on past reconciliations and on analysts' decisions."""
