-- replace_load_table: the class table after replacement.
SELECT * FROM property_classes
