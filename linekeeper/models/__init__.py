"""Machine learning jobs: forecasting, prediction and segmentation."""

from datetime import date

# Predictive models are trained on data before this date and evaluated on the rest.
DEFAULT_CUTOFF = date(2024, 12, 30)
