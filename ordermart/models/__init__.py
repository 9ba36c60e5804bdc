"""Models trained on order data: segmentation, forecasting, recommendations and product graphs."""
