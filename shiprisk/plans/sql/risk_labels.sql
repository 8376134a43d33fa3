SELECT * FROM risk_labels
