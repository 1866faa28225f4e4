-- build_dim_property_class: the class dimension.
SELECT * FROM property_classes
