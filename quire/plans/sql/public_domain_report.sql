SELECT * FROM public_domain
