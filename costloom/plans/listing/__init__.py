"""Marketplace listings for the products that a tenant bought for the first time."""
