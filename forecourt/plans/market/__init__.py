"""Detailed analysis of prices, turnover and dealers."""
