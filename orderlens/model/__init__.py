"""The content-based two-tower rating model and its distributed training."""
