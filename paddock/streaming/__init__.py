"""Delivery folders consumed as a stream."""
