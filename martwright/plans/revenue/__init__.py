"""Revenue in USD: currency conversion, lifetime totals and loyalty tiers."""
