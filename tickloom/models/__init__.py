"""Models fitted to tick data. Predictive models are trained on earlier sessions and scored on later ones."""
