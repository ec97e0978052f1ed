"""Item-to-item models: co-occurrence weights, similarities, association rules and frequent itemsets."""
