-- The faculties as column names.
'abp', 'external', 'fbe', 'foa', 'fos', 'mdhs', 'mgse', 'mls', 'mse', 'other', 'unknown', 'vas', 'vcamcm'
