SELECT * EXCLUDE (slice) FROM sliced_measures WHERE slice[:2] = ['subtotal', 'nnn']
