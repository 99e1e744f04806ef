-- The columns of the storage tables by faculty.
'abp', 'fbe', 'foa', 'mgse', 'mse', 'mls', 'mdhs', 'fos', 'vas', 'vcamcm', 'services', 'external', 'unknown'
