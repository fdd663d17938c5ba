"""Business rules: master data cleaning and the sale line transformation layers."""
