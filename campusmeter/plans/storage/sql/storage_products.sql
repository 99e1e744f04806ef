-- The reported products.
SELECT * FROM (VALUES
    (1, 'computational', 'computational'), (4, 'market', 'market'), (10, 'vault', 'vault'),
    (23, 'market', 'market.mediaflux'), (24, 'market', 'market.gluster')
) products(product_code, "family", product)
