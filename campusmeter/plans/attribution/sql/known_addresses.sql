-- Every address that a report may have to resolve.
SELECT unnest([email, lower(email)]) AS address FROM user_accounts
UNION SELECT unnest([chief_investigator, contact_email]) FROM allocation_requests
UNION SELECT unnest([c.email_address, c.business_email_address])
      FROM (SELECT unnest(custodians) AS c FROM storage_collections)
UNION SELECT email FROM {{hpc_read_roster}}
UNION SELECT NULL
