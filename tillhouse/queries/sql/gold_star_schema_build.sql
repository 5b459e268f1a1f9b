SELECT * FROM {gold_audit}
