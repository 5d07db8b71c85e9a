SELECT * FROM catalog_i
